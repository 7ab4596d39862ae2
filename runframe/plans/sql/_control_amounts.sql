select amounts.*, if(sensor = 't_s_logged', 0, 0.0254 * pos_in) as x
from _control_rows unpivot include nulls (
  temperature for sensor in (t_1, t_2, t_3, t_4, t_5, t_s_logged)
) as amounts
left join (select * from rod_sensors where rod = 'R') using (sensor)
