-- Records of every slug labelled 'Fitness'.
select id, sub_category from flat_deals where sub_category in (select slug from category_labels where label = 'Fitness')
