with runs as (
  select trial_id, q_s, dt,
    2257e3 * 1.76 / 4217 * pow(
      q_s * 1e4 / (279e-6 * 2257e3) * sqrt(0.0589 / (9.80665 * (957.9 - 0.596))), 1 / 3
    ) as boiling
  from _good_results
  where q_s > 0
),
-- The part of the boiling term that is not proportional to the flux.
parted as (
  select *, boiling - q_s * sum(boiling * q_s) over trial / sum(q_s * q_s) over trial as own
  from runs
  window trial as (partition by trial_id)
),
unbounded as (
  select trial_id,
    count(*) as n_runs,
    n_runs >= 3 and sum(own * own) > 1e-6 * sum(boiling * boiling) as defined,
    sum(own * dt) / sum(own * own) as surface,
    (sum(q_s * dt) - surface * sum(q_s * boiling)) / sum(q_s * q_s) as joint,
    sum(boiling * dt) / sum(boiling * boiling) as surface_alone,
    sum(q_s * dt) / sum(q_s * q_s) as joint_alone
  from parted
  group by trial_id
),
choices as (
  select trial_id, unnest([[surface, joint], [surface_alone, 0], [0, joint_alone], [0, 0]]) as terms
  from unbounded
  where defined
),
best as (
  select trial_id, terms, sqrt(avg(pow(dt - terms[1] * boiling - terms[2] * q_s, 2))) as rms_residual
  from choices join runs using (trial_id)
  where list_min(terms) >= 0
  group by trial_id, terms
  qualify row_number() over (partition by trial_id order by rms_residual) = 1
)
select trial_id, n_runs, terms[1] as surface_constant, terms[2] as joint_resistance, rms_residual
from unbounded left join best using (trial_id)
