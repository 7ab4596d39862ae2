select trial_id, run_start, k_mean, count(y) as n_points, count(distinct sensor) as n_sensors
from rod_conductivity left join _tail_points using (trial_id, run_start)
group by all
