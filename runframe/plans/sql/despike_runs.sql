with windows as (
  select *,
    median(amount) over five as middle,
    count(amount) over five = 5 and abs(amount - median(amount) over five) > 5 as spike
  from _readings
  where regexp_full_match(quantity, 't_[0-5]')
  window five as (
    partition by trial_id, run_start, quantity
    order by line_no rows between 2 preceding and 2 following
  )
)
select trial_id, run_start, line_no,
  max(if(spike, middle, amount)) filter (quantity = 't_0') as t_0,
  max(if(spike, middle, amount)) filter (quantity = 't_1') as t_1,
  max(if(spike, middle, amount)) filter (quantity = 't_2') as t_2,
  max(if(spike, middle, amount)) filter (quantity = 't_3') as t_3,
  max(if(spike, middle, amount)) filter (quantity = 't_4') as t_4,
  max(if(spike, middle, amount)) filter (quantity = 't_5') as t_5,
  (count(*) filter (spike))::int as n_replaced
from windows
group by trial_id, run_start, line_no
