select * exclude (received_at, n_readings)
from _records
qualify row_number() over (partition by trial_id, run_start order by line_no desc) <= 9
