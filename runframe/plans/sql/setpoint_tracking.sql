with marked as (
  select *, setpoint is distinct from lag(setpoint) over in_turn as opens
  from _control_rows
  where setpoint is not null and t_s_logged is not null
  window in_turn as (partition by session_id order by logged_at)
),
numbered as (
  select *, (sum(opens::int) over (partition by session_id order by logged_at))::bigint as hold_no
  from marked
),
judged as (
  select *, bool_and(abs(t_s_logged - setpoint) <= 0.5) over onward as settled
  from numbered
  window onward as (partition by session_id, hold_no order by logged_at desc)
)
select session_id, hold_no, setpoint,
  min(logged_at) as began_at,
  count(*) as n_rows,
  sqrt(avg(pow(t_s_logged - setpoint, 2))) as rms_error,
  min(t_s_logged) as lowest,
  max(t_s_logged) as highest,
  (epoch_us(min(logged_at) filter (settled)) - epoch_us(began_at)) / 1e6 as settle_seconds
from judged
group by session_id, hold_no, setpoint
