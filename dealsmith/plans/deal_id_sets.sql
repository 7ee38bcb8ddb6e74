-- The sorted distinct ids of the records sharing (sub_category, price, discount).
select sub_category, price, discount_percentage, list_sort(list(distinct id)) as deal_ids
from flat_deals group by sub_category, price, discount_percentage
