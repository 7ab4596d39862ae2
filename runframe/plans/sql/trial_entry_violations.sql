with allowed (field_name, pattern) as (
  values ('surface', 'control|porous|hybrid'), ('rod', '[WXYR]'), ('coupon', 'A[0-9]'),
    ('specimen', 'B3'), ('joint', 'paste|epoxy|solder|none')
),
fields as (
  select * from trials unpivot include nulls (
    bad_value for field_name in (surface, rod, coupon, specimen, joint)
  )
)
select entry_id, field_name, trial_id,
  if(bad_value is null, 'missing', 'not_allowed') as problem,
  bad_value
from fields join allowed using (field_name)
where coalesce(not regexp_full_match(bad_value, pattern), field_name != 'specimen')
union all
select entry_id, 'trial_id', trial_id, 'repeated', null
from trials anti join _first_entries using (entry_id)
