-- Every file of the lake with its name and size.
SELECT regexp_extract(path, '[^/]*$') AS dataset_name, path, size_bytes FROM lake_datasets
