-- Included where `files` is defined: their records.
select * exclude (quantity, cell, amount),
  max(amount) filter (quantity = 'volts') as volts,
  max(amount) filter (quantity = 'amps') as amps,
  max(amount) filter (quantity = 't_0') as t_0,
  max(amount) filter (quantity = 't_1') as t_1,
  max(amount) filter (quantity = 't_2') as t_2,
  max(amount) filter (quantity = 't_3') as t_3,
  max(amount) filter (quantity = 't_4') as t_4,
  max(amount) filter (quantity = 't_5') as t_5,
  max(amount) filter (quantity = 't_w1') as t_w1,
  max(amount) filter (quantity = 't_w2') as t_w2,
  max(amount) filter (quantity = 't_w3') as t_w3,
  max(amount) filter (quantity = 'pressure') as pressure
from ({_file_cells})
where logged_at is not null and amount is not null
group by all
