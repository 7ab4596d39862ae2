select trial_id, run_start, quantity, amount
from run_results unpivot include nulls (
  amount for quantity in (
    columns(* exclude (trial_id, run_start, surface, rod, coupon, specimen, joint, good, plot))
  )
)
