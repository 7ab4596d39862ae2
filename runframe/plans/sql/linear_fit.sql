with centred as (
  select *, sum(w * x) over run / sum(w) over run as c
  from _tail_points
  window run as (partition by trial_id, run_start)
),
lines as (
  select trial_id, run_start,
    max(c) as centre,
    sum(w) as weight,
    sum(w * y) / weight as mean_y,
    sum(w * (x - c) * (x - c)) as spread,
    sum(w * (x - c) * y) / spread as slope
  from centred
  group by trial_id, run_start
  having count(distinct sensor) >= 2
)
select trial_id, run_start, n_points,
  mean_y - slope * centre as t_s,
  slope * k_mean / 10000 as q_s,
  2.262157162798204 * sqrt(1 / weight + centre * centre / spread) as t_s_err,
  2.262157162798204 * k_mean / (10000 * sqrt(spread)) as q_s_err
from _point_counts left join lines using (trial_id, run_start)
