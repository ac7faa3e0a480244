-- Lines that read exactly '<name>,F=1' once the carriage return and outer blanks are removed.
WITH l AS (
  SELECT regexp_extract(path, '^(.*/)?([^/]+)\.set$', 2) AS ea, line_no,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\s+|\s+$', '', 'g') AS clean
  FROM param_files WHERE regexp_matches(path, '^(.*/)?([^/]+)\.set$')
)
SELECT ea, regexp_extract(clean, '^([^,]+),F=1$', 1) AS param, CAST(min(line_no) AS INTEGER) AS position
FROM l WHERE regexp_matches(clean, '^([^,]+),F=1$') GROUP BY ALL
