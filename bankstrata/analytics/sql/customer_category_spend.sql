WITH recent AS (
    SELECT customer_id, merchant_category AS kind, spend
    FROM $customer_spends WHERE transaction_date >= '2025-04-02'
)
SELECT customer_id,
       sum(if(kind = 'groceries', spend, 0))::DOUBLE AS spend_groceries,
       sum(if(kind = 'travel', spend, 0))::DOUBLE AS spend_travel,
       sum(if(kind = 'utilities', spend, 0))::DOUBLE AS spend_utilities,
       sum(if(kind = 'entertainment', spend, 0))::DOUBLE AS spend_entertainment,
       sum(if(kind = 'restaurants', spend, 0))::DOUBLE AS spend_restaurants,
       sum(if(kind = 'healthcare', spend, 0))::DOUBLE AS spend_healthcare,
       sum(if(kind = 'fuel', spend, 0))::DOUBLE AS spend_fuel,
       sum(if(kind = 'retail', spend, 0))::DOUBLE AS spend_retail,
       sum(if(kind NOT IN ('groceries', 'travel', 'utilities', 'entertainment', 'restaurants',
                           'healthcare', 'fuel', 'retail'), spend, 0))::DOUBLE AS spend_other
FROM (SELECT DISTINCT customer_id FROM $accounts) LEFT JOIN recent USING (customer_id)
GROUP BY customer_id
