select trial_id, trial_date, surface, rod, coupon, specimen, joint,
  coalesce(good, true) as good,
  coalesce(plot, false) as plot,
  coalesce(remark, '') as remark
from _first_entries
where surface in ('control', 'porous', 'hybrid')
  and rod in ('W', 'X', 'Y', 'R')
  and regexp_full_match(coupon, 'A[0-9]')
  and joint in ('paste', 'epoxy', 'solder', 'none')
  and (specimen is null or specimen = 'B3')
