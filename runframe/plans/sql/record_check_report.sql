with declared as (
  select unnest(['t_0', 't_1', 't_2', 't_3', 't_4', 't_5', 't_w1', 't_w2', 't_w3', 'pressure'])
    as quantity, 'present' as check_name
  union all select unnest(['t_w1', 't_w2', 't_w3', 'pressure']), 'in_range'
  union all select 't_w_diff', 'below_limit'
),
amounts as (
  select trial_id, run_start, quantity, amount from _readings
  union all select trial_id, run_start, 't_w_diff', t_w_diff from water_temperature
),
tested as (
  select *,
    case
      when trial_id is null then null
      when check_name = 'present' then amount is null
      when check_name = 'below_limit' then amount >= 1.6
      when quantity = 'pressure' then amount not between 12 and 15
      else amount not between 95 and 101
    end as failed
  from declared left join amounts using (quantity)
)
select quantity, check_name,
  count(failed) as n_tested,
  count(*) filter (failed) as n_failed,
  count(distinct (trial_id, run_start)) filter (failed) as n_runs_failed
from tested
group by quantity, check_name
