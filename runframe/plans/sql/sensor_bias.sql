select trial_id, sensor,
  count(distinct run_start) as n_runs,
  count(*) as n_points,
  avg(residual) as bias,
  sqrt(avg(residual * residual)) as rms,
  abs(avg(residual)) > max(sigma) as suspect
from _fitted_points
where n_sensors >= 4
group by trial_id, sensor
