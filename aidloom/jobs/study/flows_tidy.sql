SELECT year, donor_iso3, donor_name, recipient_iso3, gwcode AS recipient_gwcode, recipient_name, commitment,
    contentious, sector_grouping, sector_code, cso_flow, cso_channels, channel_code, aid_t
FROM flows JOIN recipient_states USING (de_recipientcode)
