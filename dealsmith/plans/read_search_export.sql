-- Every search hit as stored.
select hit_id, index_name, message from search_hits
