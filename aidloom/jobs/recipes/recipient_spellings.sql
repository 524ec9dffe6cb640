SELECT DISTINCT de_recipientcode, recipient_name FROM aid_activities
