-- What each file would add if all the files before it loaded.
-- uses: merge_individuals, merge_events, identifier_conflicts, quarantine_result_rows
SELECT file_seq, count(id_pessoa) AS with_person,
       (SELECT count(*) FROM stage_results WHERE file_seq = r.file_seq) AS staged,
       (SELECT count(*) FROM quarantine_result_rows WHERE file_seq = r.file_seq) AS bad,
       (SELECT CAST(coalesce(sum(n_rows), 0) AS BIGINT) FROM identifier_conflicts
        WHERE file_seq = r.file_seq) AS clashing,
       (SELECT count(*) FROM merge_individuals WHERE file_seq = r.file_seq) AS new_people,
       (SELECT count(*) FROM merge_identifiers WHERE file_seq = r.file_seq) AS new_identifiers,
       (SELECT count(*) FROM merge_events WHERE file_seq = r.file_seq) AS new_events
FROM resultado r
GROUP BY file_seq
