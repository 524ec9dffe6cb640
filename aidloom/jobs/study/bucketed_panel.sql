SELECT * FROM assemble_panel
