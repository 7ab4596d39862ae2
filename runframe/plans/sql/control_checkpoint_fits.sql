with checkpoints as (
  select session_id, row_no, logged_at,
    count(temperature + x) filter (sensor != 't_s_logged') as n_points,
    max(temperature) filter (sensor = 't_s_logged') as t_s_logged
  from control_checkpoints
  group by all
),
points as (
  select (session_id, row_no) as problem, 0 as part, x, temperature as y, 1 as w, 400::double as k
  from control_checkpoints
  where sensor != 't_s_logged' and temperature is not null and x is not null
  qualify count(*) over (partition by session_id, row_no) >= 3
),
slopes as (
  select *,
    {_fin_shape},
    y - 25 - (t_s - 25) * a - q_s * b as residual,
    (t_s - 25) * a_h + q_s * b_h as c
  from points join (select *, h_a as h from ({_fin_search}) where h_a < 200) using (problem)
),
normal as (
  select problem, t_s, q_s, h_a,
    sum(a * a) as aa, sum(a * b) as ab, sum(a * c) as ac,
    sum(b * b) as bb, sum(b * c) as bc, sum(c * c) as cc,
    aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) as determinant,
    sum(residual * residual) / determinant
      * case count(*) when 5 then pow(4.3026527297, 2) / 2 when 4 then pow(12.7062047362, 2) end
      as spread
  from slopes
  group by problem, t_s, q_s, h_a
)
select checkpoints.*,
  t_s, sqrt(spread * (bb * cc - bc * bc)) as t_s_err,
  q_s, sqrt(spread * (aa * cc - ac * ac)) as q_s_err,
  h_a, sqrt(spread * (aa * bb - ab * ab)) as h_a_err
from checkpoints left join normal on problem = (session_id, row_no)
