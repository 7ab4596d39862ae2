-- Included in a select list with x, k and h. The model is 25 + (t_s - 25) * a + q_s * b, and a_h
-- and b_h are the derivatives of a and b by h.
greatest(x - 0.0381, 0) as u,
sqrt(2 * h / (0.0047625 * k)) as m,
if(m = 0, u, sinh(m * u) / m) as s,
cosh(m * u) as a,
10000 / k * (least(x, 0.0381) * a + s) as b,
u * s / (0.0047625 * k) as a_h,
10000 / k * (
  0.0381 * a_h + if(m * u < 1e-4, pow(u, 3) / 3, (u * a - s) / (m * m)) / (0.0047625 * k)
) as b_h
