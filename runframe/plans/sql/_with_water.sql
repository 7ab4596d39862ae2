-- Included where `bath` is defined: its rows with both estimates of the water temperature.
select *,
  list_avg([t_w1, t_w2, t_w3]) as t_w_mean,
  (650.17534844798 + d - sqrt(
    pow(650.17534844798 + d, 2) - 4 * (-0.23855557567849 + 650.17534844798 * d)
  )) / 2 - 273.15 as t_sat,
  (t_w_mean + t_sat) / 2 as t_w,
  abs(t_w_mean - t_sat) as t_w_diff
from (
  select *,
    pow(if(pressure between 12 and 15, pressure, null) * 0.006894757293168361, 0.25) as b,
    b * b - 17.073846940092 * b + 14.915108613530 as e,
    1167.0521452767 * b * b + 12020.824702470 * b - 4823.2657361591 as f,
    -724213.16703206 * b * b - 3232555.0322333 * b + 405113.40542057 as g,
    2 * g / (-f - sqrt(f * f - 4 * e * g)) as d
  from bath
)
