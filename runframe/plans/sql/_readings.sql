-- One row per record and reading, missing ones included.
select * from _records unpivot include nulls (
  amount for quantity in (volts, amps, t_0, t_1, t_2, t_3, t_4, t_5, t_w1, t_w2, t_w3, pressure)
)
