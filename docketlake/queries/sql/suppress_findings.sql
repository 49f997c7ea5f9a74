SELECT DISTINCT
    finding_id, lake_zone, finding_type, severity,
    (lake_zone = 'curated' AND finding_type = 'Policy:IAMUser/S3BucketPublicAccessDisabled')
        IS TRUE AS archived
FROM findings
