"""Declared schemas for all raw tables. Timestamps are in UTC and stored without a time zone."""

SCHEMAS = {
    "onboarding_applications": """
        application_id bigint, status string, opportunity_id bigint, merchant_account_id bigint,
        merchant_name string, line_of_business string, country string, final_reviewer_id bigint,
        created_at timestamp_ntz, modified_at timestamp_ntz, loaded_at timestamp_ntz
    """,
    "dim_opportunity": """
        opportunity_id bigint, created_at timestamp_ntz, sales_rep string, lead_source_bucket string,
        loaded_at timestamp_ntz
    """,
    "dim_merchant": """
        merchant_account_id bigint, merchant_name string, merchant_created_at timestamp_ntz,
        loaded_at timestamp_ntz
    """,
    "dim_country": """
        country_key bigint, country_iso_name string, country_iso3_code string, region string,
        risk_level string, loaded_at timestamp_ntz
    """,
    "dim_user": "user_id bigint, user_name string, loaded_at timestamp_ntz",
    "public_holidays": "country_key bigint, holiday_date date, holiday_name string",
    "web_events": """
        event_id bigint, event_name string, derived_tstamp timestamp_ntz, collector_tstamp timestamp_ntz,
        domain_userid string, domain_sessionid string, visit_page_number int,
        user_id string, user_ipaddress string, useragent string, dvce_type string, os_timezone string,
        page_urlhost string, page_urlpath string,
        referer_url string, refr_medium string, refr_source string, refr_term string,
        marketing_medium string, marketing_source string, marketing_term string, marketing_content string,
        marketing_campaign string, marketing_click_id string, marketing_network string,
        scroll_y int, viewport_height int, doc_height int,
        target_url string, form_id string, form_field string, social_network string, social_action string,
        tr_orderid string, tr_total double, tr_paid boolean,
        ti_orderid string, ti_sku string, ti_price double, ti_quantity int
    """,
    "web_page_context": "root_id bigint, page_view_id string, root_tstamp timestamp_ntz",
    "channel_mapping": "rule_id bigint, match_field string, match_value string, channel string",
    "sensor_events": "reading_id bigint, sensor_id bigint, event_type int, value double",
    "crm_contacts": "contact_id bigint, email string, interest_ms bigint, signup_date string, staff_count string",
    "support_conversations": "id bigint, email string, created_at timestamp_ntz, subject string",
    "conversation_tags": "conversation_id bigint, tag string",
}
