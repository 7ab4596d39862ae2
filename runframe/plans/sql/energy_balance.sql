select trial_id,
  count(*) as n_runs,
  avg(supplied) as input_w,
  avg(boiled) as output_w,
  output_w / input_w as efficiency,
  sum((supplied - boiled) * (t_0 - 25)) / nullif(sum(pow(t_0 - 25, 2)), 0) as leak,
  count(*) filter (boiled < 0 or boiled > supplied) as n_impossible
from (select *, volts * amps as supplied, q_s * pi() * pow(0.47625, 2) as boiled from run_results)
where t_s is not null and volts > 0 and amps > 0
group by trial_id
