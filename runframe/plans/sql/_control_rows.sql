select *, row_number() over (partition by session_id order by logged_at) - 1 as row_no
from (
  select distinct session_id, logged_at,
    if(isfinite(t_1), t_1, null) as t_1,
    if(isfinite(t_2), t_2, null) as t_2,
    if(isfinite(t_3), t_3, null) as t_3,
    if(isfinite(t_4), t_4, null) as t_4,
    if(isfinite(t_5), t_5, null) as t_5,
    if(isfinite(t_s_logged), t_s_logged, null) as t_s_logged,
    if(isfinite(setpoint), setpoint, null) as setpoint
  from control_log
)
