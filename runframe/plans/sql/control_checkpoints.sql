select session_id, row_no, sensor, logged_at, x, temperature,
  avg(temperature) over (partition by session_id, sensor order by row_no desc) as mean_onward
from _control_amounts
qualify row_no % 2000 = 0 or row_no = max(row_no) over (partition by session_id)
