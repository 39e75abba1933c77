WITH {{mapping}}, {{components}}
SELECT if(feed = 'buyer', 'creative', feed) AS id_level, feed_id AS mapped_id, component_id,
    count(*) OVER (PARTITION BY component_id) AS n_ids,
    count(*) FILTER (feed = 'server') OVER (PARTITION BY component_id) AS n_servers
FROM components
