select paper_dir, fig_dir, status,
  if(status = 'ok', count(overwritten), null) as n_sets,
  if(status = 'ok', count(*) filter (overwritten), null) as n_overwritten,
  if(status = 'ok', count(*) filter (not overwritten and len(pairs) = 0), null) as n_empty,
  if(status = 'ok', coalesce(sum(len(pairs)) filter (not overwritten), 0), null)::bigint as n_points
from _figures left join _data_sets using (paper_dir, fig_dir)
group by paper_dir, fig_dir, status
