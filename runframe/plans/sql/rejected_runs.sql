with judged as (
  select trial_id, run_start,
    case
      when trial_id not in (select trial_id from trials) then 'unknown_trial'
      when trial_id not in (select trial_id from load_trials) then 'invalid_trial'
      when n_incomplete > 0 then 'missing_reading'
      when t_w_diff >= 1.6 then 'water_mismatch'
    end as reason,
    n_records,
    n_incomplete
  from _run_means
)
select * from judged where reason is not null
