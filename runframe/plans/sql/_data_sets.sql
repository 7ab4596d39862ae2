select paper_dir, fig_dir,
  entry ->> 'name' as dataset,
  json_extract(entry, '$.data[*].value') as pairs,
  place < max(place) over (partition by paper_dir, fig_dir, entry ->> 'name') as overwritten
from (
  select *, unnest(data_sets::json[]) as entry, generate_subscripts(data_sets::json[], 1) as place
  from _figures
  where status = 'ok'
)
