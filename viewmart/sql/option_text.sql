-- The option list as compact JSON without null members.
to_json(list_transform(option, lambda o: json_merge_patch('{}', to_json(o))))::TEXT
