SELECT dis_no, lower(concat_ws('_', disaster_group, disaster_type)) AS label FROM disasters
