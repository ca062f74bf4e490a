-- Load order, rows and target column count per landing file under add-new-columns.
WITH f AS (
  SELECT _file_path, count(*) AS row_count, max(_file_modified) AS m, bool_or(channel IS NOT NULL) AS has FROM landing_txn_rows GROUP BY 1
), n AS (SELECT *, row_number() OVER (ORDER BY m, _file_path) AS load_no FROM f)
SELECT _file_path, CAST(load_no AS INTEGER) AS load_no, row_count,
  CAST(13 + CASE WHEN load_no >= (SELECT min(load_no) FROM n WHERE has) THEN 1 ELSE 0 END AS INTEGER) AS target_columns
FROM n
