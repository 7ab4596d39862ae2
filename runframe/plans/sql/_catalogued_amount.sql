-- Included in a select list that groups rows with `amount` and `line_no` by `agg`.
case agg
  when 'size' then count(*)
  when 'count' then count(amount)
  when 'sum' then coalesce(sum(amount), 0)
  when 'mean' then avg(amount)
  when 'min' then min(amount)
  when 'max' then max(amount)
  when 'first' then arg_min(amount, line_no)
  when 'last' then arg_max(amount, line_no)
  when 'var' then var_samp(amount)
  when 'std' then stddev_samp(amount)
  when 'sem' then stddev_samp(amount) / sqrt(count(amount))
end
