with axes as (
  select quantity, if(units = '', quantity, quantity || ' (' || units || ')') as label
  from column_catalogue
)
select trial_id, run_start, error_name, joint,
  list_position(['paste', 'epoxy', 'solder', 'none'], joint)::int as joint_order,
  t_5,
  error_value,
  (select label from axes where quantity = 't_5') as x_label,
  label as y_label
from _errors join axes on quantity = error_name
