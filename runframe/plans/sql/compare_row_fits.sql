with points as (
  select (session_id, row_no) as problem, 0 as part, x, temperature as y, 1 as w, 400::double as k
  from _control_amounts
  where sensor != 't_s_logged' and temperature is not null and x is not null
  qualify count(*) over (partition by session_id, row_no) >= 3
)
select session_id, logged_at, row_no, t_5, t_s_logged, setpoint,
  t_s as t_s_fitted,
  q_s as q_s_fitted
from _control_rows left join ({_fin_search}) on problem = (session_id, row_no) and h_a < 200
