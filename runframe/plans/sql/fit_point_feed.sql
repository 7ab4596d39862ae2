with points as (
  select *, [t_1, t_2, t_3, t_4, t_5][right(sensor, 1)::int] as measured,
    {_fin_shape}
  from _plotted_runs join sensor_positions using (trial_id)
)
select trial_id, slot, sensor, run_start, x, measured,
  sigma * 2.262157162798204 / 3 as measured_err,
  measured - 25 - (t_s - 25) * a - q_s * b as residual
from points
