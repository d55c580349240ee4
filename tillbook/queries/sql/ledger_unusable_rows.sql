-- uses: ledger_typed
SELECT raw.*, errors FROM ledger_rows raw JOIN ledger_typed USING (seq) WHERE NOT usable
