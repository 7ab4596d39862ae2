-- Included where `unrepaired` is defined: its rows, filled forward within each `scope`.
with good as (
  select * replace (
    if(t_w1 between 95 and 101, t_w1, null) as t_w1,
    if(t_w2 between 95 and 101, t_w2, null) as t_w2,
    if(t_w3 between 95 and 101, t_w3, null) as t_w3,
    if(pressure between 12 and 15, pressure, null) as pressure
  )
  from unrepaired
),
filled as (
  select list_count([t_w1, t_w2, t_w3, pressure]) as n_good, * replace (
    last_value(t_w1 ignore nulls) over so_far as t_w1,
    last_value(t_w2 ignore nulls) over so_far as t_w2,
    last_value(t_w3 ignore nulls) over so_far as t_w3,
    last_value(pressure ignore nulls) over so_far as pressure
  )
  from good
  window so_far as (partition by scope order by trial_id, run_start, line_no)
)
select * exclude (scope, n_good),
  (list_count([t_w1, t_w2, t_w3, pressure]) - n_good)::int as n_filled,
  (4 - list_count([t_w1, t_w2, t_w3, pressure]))::int as n_unfilled
from filled
