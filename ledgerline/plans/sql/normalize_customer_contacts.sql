-- Standardized names, e-mail, phone digits and segment of every extract row.
SELECT customer_id, _ingest_ts,
  array_to_string(list_transform(string_split(trim(first_name, ' ' || chr(9)), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
  array_to_string(list_transform(string_split(trim(last_name, ' ' || chr(9)), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
  nullif(lower(trim(email, ' ' || chr(9))), '') AS email,
  nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
  nullif(upper(trim(segment, ' ' || chr(9))), '') AS segment
FROM bank_customers
