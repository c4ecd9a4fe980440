SELECT customer_id, display_name, email, city, country, balance, created_date FROM stg_customers
