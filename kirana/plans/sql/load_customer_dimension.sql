, firsts AS (SELECT customer_id, min(order_date) AS first_d FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.signup_date,
       array_to_string(list_transform(string_split(lower(nullif(trim(regexp_replace(c.city, '\s+', ' ', 'g')), '')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS city,
       array_to_string(list_transform(string_split(lower(nullif(trim(regexp_replace(c.state, '\s+', ' ', 'g')), '')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS state,
       nullif(trim(c.city_tier), '') AS city_tier, nullif(trim(c.age_group), '') AS age_group,
       nullif(trim(c.gender), '') AS gender, c.is_member, c.member_since,
       c.signup_date IS NULL OR coalesce(c.signup_date > f.first_d, FALSE) AS signup_suspect
FROM customers c LEFT JOIN firsts f USING (customer_id)
