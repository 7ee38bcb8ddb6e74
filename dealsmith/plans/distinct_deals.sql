-- Each distinct record once.
select distinct * from flat_deals
