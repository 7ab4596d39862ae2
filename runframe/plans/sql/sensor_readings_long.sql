select r.trial_id, run_start, line_no, sensor, logged_at, x, amount as temperature, sigma
from _readings as r join sensor_positions as p on p.trial_id = r.trial_id and sensor = quantity
where amount is not null
