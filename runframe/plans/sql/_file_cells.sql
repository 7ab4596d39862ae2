-- Included where `files` is defined: one row per line after the header and reading.
with split as ({_file_lines}),
named as (
  select body.* exclude (cells), quantity,
    body.cells[list_position(head.cells, 'time')] as time_cell,
    body.cells[list_position(head.cells, header)] as cell
  from split as body join split as head using (trial_id, file_name) join _headers on true
  where head.line_no = 0 and body.line_no > 0
)
select * exclude (time_cell),
  case when regexp_full_match(time_cell, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
    then try_cast(time_cell as timestamp)
  end as logged_at,
  if(isfinite(try_cast(cell as double)) and not contains(cell, '_'), try_cast(cell as double), null)
    as amount
from named
