case when regexp_full_match(file_name, '\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d\.csv')
  then try_strptime(file_name, '%Y-%m-%dT%H-%M-%S.csv')
end
