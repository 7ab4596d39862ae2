-- Included where `files` is defined: the cells of each line, the header being line 0.
with lines as (
  select * exclude (file_content, texts),
    unnest(texts) as line,
    generate_subscripts(texts, 1) - 1 as line_no
  from (
    select *,
      string_split(regexp_replace(file_content, '^\x{FEFF}|\n$', '', 'g'), chr(10)) as texts
    from files
  )
)
select * exclude (line),
  [
    if(cell like '"%"', replace(cell[2:-2], '""', '"'), cell)
    for cell in regexp_extract_all(rtrim(line, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    if rtrim(line, chr(13)) != ''
  ] as cells
from lines
