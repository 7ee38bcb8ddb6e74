-- Display text of every record's price and discount.
select id, case when price is not null then '$' || printf('%.2f', price) end as price_text,
  case when discount_percentage is not null then printf('%.2f', discount_percentage * 100) || '%' end as discount_text
from flat_deals
