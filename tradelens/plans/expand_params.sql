-- Named text values of each pass; passes naming a parameter twice give none.
WITH p AS (SELECT DISTINCT ON (report_path, pass_no) report_path, pass_no, params_text FROM opt_passes),
seg AS (
  SELECT report_path, pass_no, unnest(string_split(params_text, '; ')) AS s FROM p WHERE params_text IS NOT NULL
),
kv AS (
  SELECT report_path, pass_no, split_part(s, '=', 1) AS name, substr(s, strpos(s, '=') + 1) AS value
  FROM seg WHERE s <> '' AND strpos(s, '=') > 0
),
dups AS (SELECT report_path, pass_no FROM kv GROUP BY report_path, pass_no, name HAVING count(*) > 1)
SELECT * FROM kv WHERE (report_path, pass_no) NOT IN (SELECT (report_path, pass_no) FROM dups)
