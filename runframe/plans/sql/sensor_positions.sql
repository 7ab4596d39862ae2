select trial_id, sensor,
  (pos_in + length_in) * 0.0254 as x,
  if(sensor = 't_5', 1.0, 2.2)::double as sigma
from _first_entries join rod_sensors using (rod) join coupons using (coupon)
