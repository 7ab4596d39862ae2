select trial_id, run_start, q_s, superheat,
  count(flux) as n_curves,
  count(*) filter (flux < q_s) as n_below,
  n_below / nullif(n_curves, 0) as share_below
from (select *, floor(dt + 0.5)::int as superheat from _good_results)
left join _resampled_curves using (superheat)
group by trial_id, run_start, q_s, superheat
