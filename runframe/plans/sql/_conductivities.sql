-- Each record's conductivity of copper, and its place from the end of its run.
with knots as (select kelvin, k from conductivity where material = 'copper'),
placed as (
  select *,
    (t_1 + t_5) / 2 + 273.15 as rod_kelvin,
    row_number() over (partition by trial_id, run_start order by line_no desc) as from_end
  from _records
)
select placed.*,
  coalesce(
    below.k + (above.k - below.k) * (rod_kelvin - below.kelvin) / (above.kelvin - below.kelvin),
    below.k,
    above.k
  ) as k
from placed
asof left join knots as below on rod_kelvin >= below.kelvin
asof left join knots as above on rod_kelvin < above.kelvin
