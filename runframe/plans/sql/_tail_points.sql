select trial_id, run_start, sensor, x, sigma,
  temperature as y,
  1 / (sigma * sigma) as w,
  k_mean as k
from sensor_readings_long
semi join run_tails using (trial_id, run_start, line_no)
join rod_conductivity using (trial_id, run_start)
