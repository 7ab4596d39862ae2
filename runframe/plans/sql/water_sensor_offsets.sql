with readings as (
  select trial_id, t_sat, unnest(['t_w1', 't_w2', 't_w3']) as sensor,
    unnest([t_w1, t_w2, t_w3]) as reading
  from _records join water_temperature using (trial_id, run_start, line_no)
),
offsets as (select *, if(reading between 95 and 101, reading - t_sat, null) as excess from readings)
select trial_id, sensor,
  count(excess) as n_values,
  avg(excess) as mean_offset,
  stddev_samp(excess) as sd_offset
from offsets
group by trial_id, sensor
