with windowed as (
  select *,
    time_bucket(interval 5 minute, logged_at) - to_minutes(unnest([0, 5])) as window_start,
    [amount for amount in [t_w1, t_w2, t_w3] if amount between 95 and 101] as water,
    if(pressure between 12 and 15, pressure, null) as allowed_pressure
  from _records
)
select trial_id, window_start,
  count(*) as n_records,
  count(*) filter (len(water) < 3 or allowed_pressure is null) as n_bad,
  list_avg(flatten(list(water))) as mean_water,
  avg(allowed_pressure) as mean_pressure,
  max(t_0) as max_t_0
from windowed
group by trial_id, window_start
