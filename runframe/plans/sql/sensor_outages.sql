with judged as (
  select *,
    if(quantity = 'pressure', amount between 12 and 15, amount between 95 and 101) is true as good
  from _readings
  where quantity in ('t_w1', 't_w2', 't_w3', 'pressure')
),
placed as (
  select *,
    sum(good::int) over channel as stretch,
    lag(amount) over channel as earlier,
    lead(line_no) over channel is not null as followed
  from judged
  window channel as (partition by trial_id, run_start, quantity order by line_no)
)
select trial_id, run_start, quantity as sensor,
  min(line_no) as first_line,
  max(line_no) as last_line,
  first(logged_at order by line_no) as began_at,
  last(logged_at order by line_no) as ended_at,
  count(*) as n_records,
  count(*) - count(amount) as n_missing,
  first(earlier order by line_no) as held_value,
  bool_and(followed) as recovered
from placed
where not good
group by trial_id, run_start, quantity, stretch
