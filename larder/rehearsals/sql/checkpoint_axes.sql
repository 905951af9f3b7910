-- with: visits
SELECT cuisine, diet, completed_at, rows_written FROM completed_axes
UNION ALL
SELECT cuisine, diet, last_fetch, written
FROM visits ANTI JOIN completed_axes USING (cuisine, diet)
WHERE completed
QUALIFY row_number() OVER (PARTITION BY cuisine, diet ORDER BY batch_id, axis_seq) = 1
