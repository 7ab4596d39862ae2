with swept as (
  select * from (select *, unnest([5, 9, 20]) as tail_length from _conductivities)
  where from_end <= tail_length
),
runs as (
  select trial_id, run_start, tail_length, count(*) as n_records, coalesce(avg(k), 400) as k_mean
  from swept
  group by all
),
points as (
  select (trial_id, run_start, tail_length) as problem, 0 as part, x, k_mean as k,
    avg(temperature) as y,
    sum(1 / (sigma * sigma)) as w
  from swept
  join sensor_readings_long using (trial_id, run_start, line_no)
  join runs using (trial_id, run_start, tail_length)
  group by trial_id, run_start, tail_length, x, k_mean
  qualify count(*) over (partition by trial_id, run_start, tail_length) >= 3
)
select trial_id, run_start, tail_length, n_records, t_s, q_s,
  case tail_length when 5 then 2.5705818356 when 9 then 2.2621571628 else 2.0859634473 end
    / sqrt(tail_length) as t_5_err
from runs left join ({_fin_search}) on problem = (trial_id, run_start, tail_length) and h_a < 200
