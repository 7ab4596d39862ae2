with amounts as (
  select * from _benchmarks unpivot include nulls (
    amount for sensor in (t_0, t_1, t_2, t_3, t_4, t_5)
  )
),
levels as (
  select file_name, sensor,
    min(logged_at) as began_at,
    list_avg(list(amount order by line_no)[:10]) as start_level,
    list_avg(list(amount order by line_no)[-10:]) as end_level
  from amounts
  group by file_name, sensor
  having count(*) >= 20
),
per_file as (
  select file_name, sensor,
    (epoch_us(logged_at) - epoch_us(began_at)) // 60000000 as minute_no,
    avg((amount - start_level) / (end_level - start_level)) as progress
  from amounts join levels using (file_name, sensor)
  where amount is not null and abs(end_level - start_level) >= 0.5
  group by all
)
select sensor, minute_no,
  count(*) as n_files,
  avg(progress) as mean_progress,
  stddev_samp(progress) as sd_progress
from per_file
group by sensor, minute_no
