from tillbook.cli import main

raise SystemExit(main())
