-- uses: checked_result_rows
SELECT * EXCLUDE (event_day) FROM checked_result_rows WHERE reason IS NOT NULL
