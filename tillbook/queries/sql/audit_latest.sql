-- uses: audit_entries
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, line_no DESC)::INTEGER AS rank_no,
       * EXCLUDE (changes_kind)
FROM audit_entries
QUALIFY rank_no <= 100
