-- Included where `points` and `tried` are defined: every point under the best t_s and q_s that its
-- part of the problem has at each tried h.
with shaped as (
  select *,
    {_fin_shape}
  from points join tried using (problem)
),
sums as (
  select *,
    sum(w * a * a) over fit as aa,
    sum(w * a * b) over fit as ab,
    sum(w * b * b) over fit as bb,
    sum(w * a * (y - 25)) over fit as a_y,
    sum(w * b * (y - 25)) over fit as b_y
  from shaped
  window fit as (partition by problem, part, h)
)
select *,
  25 + (a_y * bb - b_y * ab) / (aa * bb - ab * ab) as t_s,
  (b_y * aa - a_y * ab) / (aa * bb - ab * ab) as q_s,
  y - 25 - (t_s - 25) * a - q_s * b as residual,
  (t_s - 25) * a_h + q_s * b_h as by_h
from sums
