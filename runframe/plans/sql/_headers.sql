select * from (
  values
    (1, 'volts', 'V (V)'),
    (2, 'amps', 'I (A)'),
    (3, 't_0', 'T0cal (C)'),
    (4, 't_1', 'T1cal (C)'),
    (5, 't_2', 'T2cal (C)'),
    (6, 't_3', 'T3cal (C)'),
    (7, 't_4', 'T4cal (C)'),
    (8, 't_5', 'T5cal (C)'),
    (9, 't_w1', 'Tw1cal (C)'),
    (10, 't_w2', 'Tw2cal (C)'),
    (11, 't_w3', 'Tw3cal (C)'),
    (12, 'pressure', 'Pcal (psi)')
) as known (place, quantity, header)
