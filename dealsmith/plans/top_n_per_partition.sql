-- Each provider's five best-selling current deals.
with cur as (select * from (select *, row_number() over (partition by id order by try_strptime(updated_at, '%Y-%m-%dT%H:%M:%SZ') desc nulls last, price asc nulls last, number_sold desc nulls last, title asc nulls last, category asc nulls last, sub_category asc nulls last, discount_percentage asc nulls last, provider_name asc nulls last, merchant_id asc nulls last, url asc nulls last, online asc nulls last, expires_at asc nulls last, created_at asc nulls last, merchant_name asc nulls last, description asc nulls last, fine_print asc nulls last) as rn from flat_deals) where rn = 1)
select provider_name, rank, id, number_sold from (
  select provider_name, id, coalesce(number_sold, 0) as number_sold,
         row_number() over (partition by provider_name order by coalesce(number_sold, 0) desc, id)::int as rank from cur)
where rank <= 5
